-- Stored trust scores per level, largest first.
SELECT trust_level, count(*) AS score_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, trust_level COLLATE "C" ASC NULLS FIRST) AS INTEGER) AS rank
FROM trust_history GROUP BY trust_level
