-- The dataset list, one row per entry.
SELECT file FROM dataset_manifest
