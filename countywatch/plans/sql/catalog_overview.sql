SELECT * FROM {{refresh_overview}}
