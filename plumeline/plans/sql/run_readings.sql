-- The readings of a run; all of them unless a query narrows this step.
SELECT * FROM typed_readings
