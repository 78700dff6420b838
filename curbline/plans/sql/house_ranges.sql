WITH split AS (
    SELECT *, regexp_extract(fromhn, '[0-9]*$') AS from_digits, regexp_extract(tohn, '[0-9]*$') AS to_digits
    FROM street_ranges
), converted AS (
    SELECT tlid, side,
        CASE WHEN length(from_digits) BETWEEN 1 AND 18 THEN CAST(from_digits AS BIGINT) END AS fromhn,
        CASE WHEN length(to_digits) BETWEEN 1 AND 18 THEN CAST(to_digits AS BIGINT) END AS tohn,
        rtrim(split.fromhn, '0123456789') AS prenum,
        zip
    FROM split
)
SELECT *, count(*) AS copies FROM converted GROUP BY ALL
