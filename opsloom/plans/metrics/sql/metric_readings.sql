-- The samples with a finite value, and their non-null labels in key order.
SELECT *, list_sort([entry FOR entry IN coalesce(map_entries(labels), []) IF entry.value IS NOT NULL]) AS entries,
    coalesce(array_to_string([entry.key || '=' || entry.value FOR entry IN entries], ','), '') AS label_text
FROM metric_samples WHERE isfinite(value)
