-- The isotonic fit at a group is the greatest, over all ranges' starts up to it, of the least share
-- of positives in a range from that start that covers it.
WITH steps AS (
    SELECT floor(score * 8) / 8 AS score_from, count(*) AS exams, sum(heart_disease)::BIGINT AS positives
    FROM usable_exams
    GROUP BY score_from
),
ranges AS (
    SELECT a.score_from AS low, b.score_from AS high,
        sum(b.positives) OVER growing / sum(b.exams) OVER growing AS share
    FROM steps a JOIN steps b ON a.score_from <= b.score_from
    WINDOW growing AS (PARTITION BY a.score_from ORDER BY b.score_from)
)
SELECT score_from, exams, positives, max(least_share) AS risk
FROM steps
JOIN (SELECT high, min(share) OVER (PARTITION BY low ORDER BY high DESC) AS least_share FROM ranges)
    ON high = score_from
GROUP BY ALL
