-- Divergence between the sources of each language, and the terms that set each source apart.
WITH docs AS (
    SELECT row_number() OVER () AS n, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT n, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), terms AS (
    SELECT lang, term, count(*)::HUGEINT AS c FROM uses GROUP BY ALL HAVING count(DISTINCT n) >= 3
), groups AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, count(*)::HUGEINT AS c FROM uses GROUP BY ALL
), filled AS (
    SELECT g.lang, g.source, t.term, coalesce(k.c, 0) AS c, t.c AS lang_c
    FROM groups g JOIN terms t USING (lang) LEFT JOIN counts k ON (k.lang, k.source, k.term) = (g.lang, g.source, t.term)
), priced AS (
    SELECT lang, source, term, c,
           1 + 1000000000 * (c + 1) // (sum(c) OVER w + count(*) OVER w) AS p,
           1 + 1000000000 * (lang_c + 1) // (sum(lang_c) OVER w + count(*) OVER w) AS q
    FROM filled WINDOW w AS (PARTITION BY lang, source)
), found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum((x.p - y.p) * (x.p - y.p) // y.p), 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN priced x ON (x.lang, x.source) = (a.lang, a.source)
    LEFT JOIN priced y ON (y.lang, y.source, y.term) = (b.lang, b.source, x.term)
    GROUP BY ALL
  UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM priced WHERE c > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 200
