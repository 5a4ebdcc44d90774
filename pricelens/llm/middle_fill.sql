WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, '')) AS n, sha256('1:' || doc_id) AS digest
    FROM documents
), cuts AS (
    SELECT *,
        ('0x' || digest[1:8])::BIGINT % (n + 1) AS one, ('0x' || digest[9:16])::BIGINT % (n + 1) AS other,
        CASE
            WHEN text = '' OR contains(text, '<P>') OR contains(text, '<S>') OR contains(text, '<M>') THEN 'plain'
            WHEN ('0x' || digest[17:24])::BIGINT % 100 >= 90 THEN 'plain'
            WHEN ('0x' || digest[25:32])::BIGINT % 100 < 20 THEN 'spm'
            ELSE 'psm'
        END AS form
    FROM drawn
), pieces AS (
    SELECT *, least(one, other) AS a, greatest(one, other) AS b,
        substring(text, 1, least(one, other)) AS prefix, substring(text, least(one, other) + 1, abs(one - other)) AS middle, substring(text, greatest(one, other) + 1) AS suffix
    FROM cuts
)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN a END AS prefix_chars, CASE WHEN form <> 'plain' THEN b - a END AS middle_chars,
    sha256(CASE form
        WHEN 'plain' THEN text
        WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle
    END) AS output_sha256,
    sha256(text) AS restored_sha256
FROM pieces
