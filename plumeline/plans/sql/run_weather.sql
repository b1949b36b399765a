-- The weather of a run; all stored rows unless a query replaces this step.
SELECT * FROM typed_weather
