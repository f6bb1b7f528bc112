-- Second page of twenty medium trust scores from June 2024, newest first.
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY calculated_at DESC, score_id DESC) AS position,
           score_id, source_id, overall_score, trust_level, calculated_at
    FROM trust_history
    WHERE trust_level = 'medium' AND calculated_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00'
      AND calculated_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
) WHERE position BETWEEN 21 AND 40
