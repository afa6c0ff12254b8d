-- The feature table with each row's channels as one list.
SELECT location, time, list_value(*COLUMNS(* EXCLUDE (location, time))) AS channels
FROM feature_table
