-- Each document's words, and the words and the target of its source. The tightest sources are
-- capped first, and the share per weight that is left only rises until no further one needs it.
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized
    GROUP BY source
), shares AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER tighter - source_size))
           / (sum(weight) OVER () - (sum(weight) OVER tighter - weight)) AS per_weight
    FROM sources
    WINDOW tighter AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
       least(weight * (SELECT max(per_weight) FROM shares), 3 * source_size) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
