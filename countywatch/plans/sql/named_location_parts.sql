SELECT * FROM {{numbered_location_parts}} AS parts(record_id, city, state, zip)
