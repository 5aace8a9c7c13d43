WITH terms AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents
), used AS (SELECT doc, lang, source, unnest(terms) AS term FROM terms),
kept AS (SELECT lang, term, count(*) AS everywhere FROM used GROUP BY lang, term HAVING count(DISTINCT doc) >= 30),
sources AS (SELECT DISTINCT lang, source FROM terms),
counts AS (
  SELECT lang, s.source, k.term, k.everywhere, coalesce(c.n, 0) AS n
  FROM sources s JOIN kept k USING (lang)
  LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM used GROUP BY ALL) c USING (lang, source, term)
), shares AS (
  SELECT lang, source, term, n,
    1 + (1000000000::hugeint * (n + 5)) // (sum(n) OVER g + 5 * count(*) OVER g)::hugeint AS p,
    1 + (1000000000::hugeint * (everywhere + 5)) // (sum(everywhere) OVER g + 5 * count(*) OVER g)::hugeint AS q
  FROM counts WINDOW g AS (PARTITION BY lang, source)
), found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (SELECT x.lang, x.source, y.source AS other, sum(abs(x.p - y.p)) AS value
             FROM shares x JOIN shares y USING (lang, term) GROUP BY ALL) d
    ON d.lang = a.lang AND d.source = a.source AND d.other = b.source
  UNION ALL
  SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::bigint AS value,
  row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
FROM found
QUALIFY part = 'pair' OR rank <= 50
