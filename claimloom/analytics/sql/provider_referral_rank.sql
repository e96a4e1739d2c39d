WITH RECURSIVE visits AS (
    SELECT *, lead(npi) OVER timeline AS next_npi, lead(day) OVER timeline - day AS gap
    FROM (
        SELECT DISTINCT patient_id, claim_start_date AS day, rendering_npi AS npi FROM medical_claim
    )
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW timeline AS (PARTITION BY patient_id ORDER BY day, npi)
), moves AS (
    SELECT npi, next_npi, count(*) AS weight FROM visits
    WHERE gap <= 30 AND npi <> next_npi
    GROUP BY ALL
), providers AS (
    SELECT
        npi, count(*) OVER () AS n,
        (SELECT coalesce(sum(weight), 0) FROM moves WHERE next_npi = p.npi) AS moves_in,
        (SELECT coalesce(sum(weight), 0) FROM moves WHERE moves.npi = p.npi) AS moves_out
    FROM (SELECT DISTINCT npi FROM visits) p
), scores AS (
    SELECT 0 AS step, *, 1 / n AS score FROM providers
    UNION ALL
    SELECT
        step + 1, scores.npi, n, moves_in, moves_out,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(moves_out = 0, score, 0)) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT next_npi, sum(score * weight / moves_out) AS received
        FROM scores JOIN moves USING (npi)
        GROUP BY next_npi
    ) ON next_npi = scores.npi
    WHERE step < 20
)
SELECT npi, CAST(moves_in AS BIGINT) AS moves_in, CAST(moves_out AS BIGINT) AS moves_out, score
FROM scores
WHERE step = 20
