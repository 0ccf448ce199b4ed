SELECT *, unnest([false, true]) AS is_stored FROM {{refresh_overview}}
