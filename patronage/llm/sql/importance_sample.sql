WITH RECURSIVE shifted(byte, step, crc) AS (
    SELECT range, 0, range FROM range(256)
    UNION ALL
    SELECT byte, step + 1, xor(crc >> 1, (crc & 1) * 3988292384) FROM shifted WHERE step < 8
),
words AS (
    SELECT doc_id, is_target, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS word
    FROM (SELECT doc_id, false AS is_target, text FROM documents
          UNION ALL SELECT NULL, true, text FROM benchmark)
),
-- The CRC-32 of each distinct word, a byte at a time.
checksums(word, rest, crc) AS (
    SELECT DISTINCT word, hex(word), 4294967295::BIGINT FROM words
    UNION ALL
    SELECT word, rest[3:], xor(checksums.crc >> 8, shifted.crc)
    FROM checksums JOIN shifted ON byte = xor(checksums.crc, ('0x0' || rest[:2])::BIGINT) & 255
    WHERE step = 8 AND rest <> ''
),
features AS (
    SELECT doc_id, is_target, xor(crc, 4294967295) % 10000 AS bucket
    FROM words JOIN checksums USING (word)
    WHERE rest = ''
),
gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))
    )) AS gain
    FROM (SELECT bucket, count_if(NOT is_target)::DOUBLE AS s, count_if(is_target)::DOUBLE AS t
          FROM features GROUP BY bucket)
),
scored AS (
    SELECT doc_id, count(gain) AS n_features,
        coalesce(floor(sum(gain) / count(gain)), 0)::BIGINT AS weight,
        ('0x' || sha256('2024:' || doc_id)[:8])::BIGINT AS drawn,
        weight + floor(-1000 * ln(-ln((drawn + 0.5e0) / 4294967296)))::BIGINT AS score
    FROM documents LEFT JOIN features USING (doc_id) LEFT JOIN gains USING (bucket)
    GROUP BY doc_id
)
SELECT doc_id, n_features, weight, score, CASE WHEN place <= wanted THEN place END AS rank
FROM (SELECT *, row_number() OVER (ORDER BY n_features < 20, score DESC, doc_id) AS place,
          count_if(n_features >= 20) OVER () // 10 AS wanted
      FROM scored)
