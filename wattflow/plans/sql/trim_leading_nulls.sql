, f AS (SELECT respondent, series, min(period) FILTER (WHERE value IS NOT NULL) AS first_known FROM obs GROUP BY ALL)
SELECT o.respondent, o.series, o.period, o.value FROM obs o JOIN f USING (respondent, series)
WHERE f.first_known IS NULL OR o.period >= f.first_known
