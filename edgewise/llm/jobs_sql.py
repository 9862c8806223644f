"""DuckDB reference queries used to independently validate the output of selected jobs."""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id % 20 = 0 AND query.vec_id != other.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""

URL_VERDICTS_SQL = """
WITH rules(domain, prefix, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), located AS (
    SELECT page_id, lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host,
        regexp_extract(url, '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM located JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

VERBATIM_LEAKS_SQL = r"""
WITH docs AS (SELECT doc_id, regexp_replace(' ' || lower(text) || ' ', '[^\pL\pN]+', ' ', 'g') AS words FROM documents),
    items AS (SELECT item_id, regexp_replace(' ' || lower(text) || ' ', '[^\pL\pN]+', ' ', 'g') AS words FROM benchmark)
SELECT doc_id, item_id FROM docs JOIN items ON contains(docs.words, items.words)
"""

_ASCII_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SEARCH_TERMS = rf"unnest(regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"
_LETTER_TERMS = (
    rf"unnest(regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+'))"
)

BM25_TOP_DOCUMENTS_SQL = f"""
WITH occurrences AS (SELECT doc_id, {_SEARCH_TERMS} AS term FROM documents),
    counts AS (SELECT doc_id, term, count(*) AS tf FROM occurrences GROUP BY ALL),
    lengths AS (SELECT doc_id, count(*) AS n FROM occurrences GROUP BY ALL),
    corpus AS (SELECT count(*) AS n_docs, sum(n) AS n_terms FROM lengths),
    weights AS (
        SELECT term, floor(1000 * ln((2 * n_docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS weight
        FROM counts, corpus GROUP BY term, n_docs
    ),
    asked AS (SELECT DISTINCT * FROM (SELECT item_id, {_SEARCH_TERMS} AS term FROM benchmark)),
    scores AS (
        SELECT item_id, doc_id,
            sum(weight * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * n_docs // n_terms))))::BIGINT AS score
        FROM asked JOIN weights USING (term) JOIN counts USING (term) JOIN lengths USING (doc_id), corpus
        GROUP BY ALL
    )
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""

SOURCE_DIVERGENCE_SQL = f"""
WITH docs AS (SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, text FROM documents),
    occurrences AS (SELECT doc_id, lang, source, {_LETTER_TERMS} AS term FROM docs),
    kept AS (SELECT lang, term, count(*) AS total FROM occurrences GROUP BY ALL HAVING count(DISTINCT doc_id) >= 10),
    origins AS (SELECT DISTINCT lang, source FROM docs),
    counts AS (
        SELECT lang, source, term, total, coalesce(n, 0) AS n
        FROM origins JOIN kept USING (lang)
        LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM occurrences GROUP BY ALL) USING (lang, source, term)
    ),
    shares AS (
        SELECT lang, source, term, n, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER own AS p,
            1 + 1000000000 * (total + 2) // sum(total + 2) OVER own AS q
        FROM counts WINDOW own AS (PARTITION BY lang, source)
    ),
    distances AS (
        SELECT lang, own.source, other.source AS item,
            sum((own.p - other.p) * (own.p - other.p) // (own.p + other.p)) AS value
        FROM shares AS own JOIN shares AS other USING (lang, term) GROUP BY ALL
    ),
    items AS (
        SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
        FROM origins JOIN (SELECT lang, source AS item FROM origins) USING (lang)
        LEFT JOIN distances USING (lang, source, item)
        WHERE source != item
        UNION ALL
        SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
    )
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 10
"""

CONVERSATION_DIGESTS_SQL = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), measured AS (
    SELECT *, CASE WHEN role = 'assistant' THEN text ELSE '' END AS trained,
        len(regexp_extract_all(text, '<\|(im_start|im_end|endoftext)\|>|&#(10|38|60);')) AS n_references
    FROM turns
)
SELECT conv_id, count(*) AS n_turns,
    sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text)) AS turns_sha256,
    sum(length(trained))::BIGINT AS loss_chars,
    sha256(string_agg(trained, '' ORDER BY turn NULLS LAST, role, text)) AS loss_sha256,
    sum(length('<|im_start|> <|im_end|> ' || role || text) + 4 * n_references)::BIGINT AS formatted_chars
FROM measured
GROUP BY conv_id
"""
