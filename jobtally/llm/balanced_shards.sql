WITH sized AS (
    SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents
), placed AS (
    SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * 8 // (2 * sum(size) OVER ()))::INT AS shard
    FROM sized
), checksums AS (
    -- CRC-32 bit by bit, with its usual reflected polynomial.
    SELECT doc_id, xor(4294967295, list_reduce(
        [4294967295] || flatten([
            [('0x' || pair)::BIGINT, 0, 0, 0, 0, 0, 0, 0]
            FOR pair IN regexp_extract_all(hex(coalesce(text, '')), '..')
        ]),
        lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384)
    )) AS text_crc32
    FROM documents
)
SELECT doc_id, size, text_crc32, 'bytes' AS law, shard,
    row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot,
    NULL::INT AS grown_shard
FROM placed JOIN checksums USING (doc_id)
