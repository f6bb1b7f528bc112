-- Mean overall trust score per system over the 30 days up to 2025-01-01.
SELECT source_id,
       count(*) FILTER (WHERE calculated_at BETWEEN TIMESTAMPTZ '2024-12-02 00:00:00+00' AND TIMESTAMPTZ '2025-01-01 00:00:00+00') AS rows_in_window,
       coalesce(avg(overall_score) FILTER (WHERE calculated_at BETWEEN TIMESTAMPTZ '2024-12-02 00:00:00+00' AND TIMESTAMPTZ '2025-01-01 00:00:00+00'), 0) AS average_score
FROM trust_history GROUP BY source_id
