SELECT DISTINCT county AS county_name FROM {{pooled_records}} WHERE county <> ''
