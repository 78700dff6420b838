WITH texts AS (
    SELECT row_id, coalesce(address, '') AS given,
        lower(regexp_replace(regexp_replace(
            regexp_replace(coalesce(address, ''), '^[\s\v]+|[\s\v]+$', '', 'g'),
            '[^A-Za-z0-9 ,''&@/-]', '', 'g'), ' +', ' ', 'g')) AS cleaned
    FROM addresses
)
SELECT row_id,
    regexp_full_match(given, '[\s\v\x{85}\p{Z}]*') AS is_empty,
    regexp_matches(cleaned, '\bp*(ost)*[o0]*(ffice)*b[o0]x\b') AS po_box,
    regexp_matches(cleaned, ' (at|and|@|&) ') AS intersection,
    EXISTS (
        SELECT 1 FROM lexicon
        WHERE kind = 'institution' AND contains(cleaned, term)
            AND regexp_matches(cleaned, '(^|[^a-z0-9])' || regexp_escape(term) || '([^a-z0-9]|$)')
    ) AS institutional,
    NOT regexp_matches(cleaned, '[a-z0-9]')
        OR trim(cleaned) IN (SELECT term FROM lexicon WHERE kind = 'placeholder') AS non_address_text
FROM texts
