"""DuckDB statements for the text queries that SQL can state; the tests compare the two."""

FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           concat(
               CASE WHEN len(words) < 50 THEN 'A' END,
               CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' END,
               CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body)
                    THEN 'C' END,
               CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
               CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END
           ) AS fails,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
), kinds AS (
    SELECT part, fails, good, toxic, count(*) AS n FROM judged GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), steps AS (
    SELECT concat(a.x, b.x, c.x, d.x, e.x) AS filter_order, step::INT AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), fates AS (
    SELECT *, filter_order[step] AS filter, contains(fails, filter_order[step]) AS fails_here,
           translate(fails, left(filter_order, step - 1), '') != fails AS gone
    FROM kinds, steps
), counted AS (
    SELECT part, filter_order, step, filter,
           sum(if(NOT gone AND NOT fails_here, n, 0))::BIGINT AS kept,
           sum(if(NOT gone AND fails_here, n, 0))::BIGINT AS removed,
           sum(if(gone AND fails_here, n, 0))::BIGINT AS redundant,
           sum(if(fails = filter, n, 0))::BIGINT AS unique_fails,
           sum(if(NOT gone AND fails_here AND good, n, 0))::BIGINT AS good_lost,
           sum(if(NOT gone AND fails_here AND toxic, n, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE (filter), sum(removed) OVER (PARTITION BY part, filter)::BIGINT AS shapley, filter
FROM counted
"""
