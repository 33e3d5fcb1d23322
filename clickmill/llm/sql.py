"""DuckDB reference queries for the jobs with exactly specified output. The tests compare each job with its query."""

CHAT_EXAMPLES_SQL = r"""
WITH turns AS (
    SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, speaker, md5(said)) - 1 AS place
    FROM (SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS speaker, coalesce(text, '') AS said
        FROM conversations)
), people AS (
    SELECT DISTINCT conv_id, place // 256 AS part, speaker AS perspective FROM turns WHERE speaker <> 'system'
), seen AS (
    SELECT turns.conv_id, perspective, place, part, speaker = perspective AS is_own,
        regexp_replace(said, '<\|(im_start|im_end)\|>', '<_\1_>', 'g') || '<|im_end|>' AS content,
        '<|im_start|>' || CASE speaker WHEN 'system' THEN 'system' WHEN perspective THEN 'assistant'
            ELSE 'user name=' || replace(url_encode(speaker), '%20', '+') END || chr(10) || content || chr(10) AS block
    FROM turns JOIN people ON turns.conv_id IS NOT DISTINCT FROM people.conv_id
    QUALIFY place // 256 = part OR place = max(place) FILTER (speaker = 'system' AND place < 256 * part)
        OVER (PARTITION BY turns.conv_id, perspective, part)
), placed AS (
    SELECT *, sum(length(block)) OVER (PARTITION BY conv_id, perspective, part ORDER BY place) - 1 AS stop FROM seen
)
SELECT conv_id, perspective, part, string_agg(block, '' ORDER BY place) AS text,
    string_agg(is_own::INT::VARCHAR, '' ORDER BY place) AS turn_mask,
    coalesce(string_agg((stop - length(content)) || ':' || stop, ',' ORDER BY place) FILTER (is_own), '') AS loss_spans
FROM placed GROUP BY conv_id, perspective, part
"""

# Unsigned CRC-32 of the UTF-8 bytes of the ``spelled`` column, computed bit by bit.
CRC32_SQL = r"""
xor(4294967295, list_reduce(
    flatten([[(('0x' || pair)::BIGINT >> bit) & 1 FOR bit IN range(8)]
        FOR pair IN regexp_extract_all(hex(encode(spelled)), '..')]),
    lambda crc, bit: xor(crc >> 1, 3988292384 * xor(crc & 1, bit)), 4294967295::BIGINT))
"""

LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

WORD_OCCURRENCES_SQL = f"SELECT doc_id, unnest(regexp_extract_all({LOWERCASE_TEXT_SQL}, '[a-zÀ-ÿ]+')) AS word FROM documents"

# Expects an ``occurrences`` table with a ``word`` column.
SPELLING_GROUPS_SQL = """
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 5 GROUP BY word HAVING count(*) >= 3
), gaps AS (
    SELECT word, place, left(word, place) || substring(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
), near AS (
    SELECT one.word, other.word AS other FROM gaps AS one JOIN gaps AS other USING (place, rest)
    WHERE one.word <> other.word
    UNION SELECT gaps.word, rest FROM gaps JOIN words ON rest = words.word
    UNION SELECT rest, gaps.word FROM gaps JOIN words ON rest = words.word
), best AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS other, max(n) AS other_n
    FROM near JOIN words ON other = words.word GROUP BY near.word
), linked AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near, if(other_n >= 2 * n, other, NULL) AS form,
        if(other_n >= 2 * n, other_n, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)
), walked AS (
    SELECT word, word AS reached, form AS next FROM linked
    UNION ALL SELECT walked.word, next, form FROM walked JOIN linked ON next = linked.word
)
SELECT word, form, reached AS root, n, n_near, form_n FROM linked JOIN walked USING (word) WHERE next IS NULL
"""

SPELLING_VARIANTS_SQL = (
    f"WITH occurrences AS ({WORD_OCCURRENCES_SQL}) FROM ({SPELLING_GROUPS_SQL})"
)

REPEATED_PASSAGES_SQL = """
WITH places AS (
    SELECT doc_id, place, bytes[place:place] AS byte, bytes[place:place + 99] AS string
    FROM (SELECT doc_id, encode(text) AS bytes, unnest(generate_series(1, strlen(text))) AS place FROM documents)
), judged AS (
    SELECT doc_id, place, byte,
        octet_length(string) = 100 AND row_number() OVER (PARTITION BY string ORDER BY doc_id, place) > 1 AS repeats
    FROM places
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS goes FROM judged
), marked AS (
    SELECT *, goes AND NOT lag(goes, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (goes) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT goes), ''))) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

IMPORTANCE_RESAMPLING_SQL = rf"""
WITH split AS (
    SELECT doc_id, in_corpus, regexp_extract_all({LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, true AS in_corpus, text FROM documents UNION ALL SELECT NULL, false, text FROM benchmark)
), spelled_out AS (
    SELECT doc_id, in_corpus, unnest(words) AS spelled FROM split
    UNION ALL SELECT doc_id, in_corpus, unnest(words[:-2]) || ' ' || unnest(words[2:]) FROM split
), features AS (
    SELECT doc_id, in_corpus, bucket
    FROM spelled_out JOIN (SELECT spelled, {CRC32_SQL} % 10000 AS bucket
        FROM (SELECT DISTINCT spelled FROM spelled_out)) USING (spelled)
), counted AS (
    SELECT bucket, count_if(in_corpus)::DOUBLE AS s, count_if(NOT in_corpus)::DOUBLE AS t FROM features GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counted
), weighed AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(floor(sum(gain) / count(gain)), 0)::BIGINT AS weight,
        count(gain) >= 2 * 20 - 1 AS is_long, ('0x' || sha256('7:' || doc_id)[:8])::BIGINT::DOUBLE AS draw
    FROM documents LEFT JOIN features USING (doc_id) LEFT JOIN gains USING (bucket) GROUP BY doc_id
), scored AS (
    SELECT *, weight + floor(-1000 * ln(-ln((draw + 0.5) / 4294967296)))::BIGINT AS score FROM weighed
), placed AS (
    SELECT *, row_number() OVER (ORDER BY is_long DESC, score DESC, doc_id) AS place FROM scored
)
SELECT doc_id, n_features, weight, score, if(place <= 25 * count_if(is_long) OVER () // 100, place, NULL) AS rank
FROM placed
"""
