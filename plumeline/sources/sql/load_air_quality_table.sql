-- Every stored reading, typed.
SELECT * EXCLUDE (loaded_at) FROM typed_readings
