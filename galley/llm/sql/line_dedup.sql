WITH split AS (SELECT doc_id, source, md5(text) AS page, string_split(text, chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13) || chr(11) || chr(12)) AS bare
    FROM (SELECT doc_id, source, page, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split)
),
sites AS (SELECT source, count(DISTINCT text) AS site_pages FROM documents GROUP BY source),
boilerplate AS (
    SELECT source, bare, true AS listed
    FROM lines JOIN sites USING (source)
    WHERE bare <> ''
    GROUP BY source, bare, site_pages
    HAVING count(DISTINCT page) >= 4 AND count(DISTINCT page) / site_pages > 0.02
),
cleaned AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (listed IS NULL), '') AS text,
        count(listed) AS lines_removed
    FROM lines LEFT JOIN boilerplate USING (source, bare)
    GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(lines_removed, 0)::INTEGER AS lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
