-- uses: silver_verdicts, gold_verdicts
SELECT * FROM silver_verdicts WHERE broken
UNION ALL SELECT * FROM gold_verdicts WHERE broken
