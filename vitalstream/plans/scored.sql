-- The log records that can be scored.
SELECT * REPLACE (oldpeak::DOUBLE AS oldpeak) FROM assessed WHERE score IS NOT NULL
