"""DuckDB reference SQL for the expected corpus query results, implemented independently of the operators."""

NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS v FROM embeddings
        WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
    scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
        FROM vectors q JOIN vectors c ON c.vec_id != q.vec_id WHERE q.vec_id % 100 = 0)
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scored QUALIFY rank <= 10"""

CHAT_PERSPECTIVES = r"""
    WITH said AS (
        SELECT DISTINCT conv_id, turn, role,
               regexp_replace(coalesce(text, ''), '<(\|im_(start|end)\|>)', '<\\\1', 'g') AS text
        FROM conversations),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role NULLS FIRST, text) - 1 AS n
        FROM said),
    speakers AS (SELECT DISTINCT conv_id, n // 512 AS part, role AS participant FROM ranked WHERE role != 'system'),
    participants AS (
        SELECT p.conv_id, part, participant, min(n) AS first_system, max(n) AS last_system
        FROM speakers p LEFT JOIN (SELECT * FROM ranked WHERE role = 'system') s
            ON s.conv_id IS NOT DISTINCT FROM p.conv_id AND n < 512 * part
        GROUP BY ALL),
    shown AS (
        SELECT conv_id, part, participant,
               unnest(list_distinct([first_system, last_system] || range(512 * part - 1, last_n + 1))) AS n
        FROM (SELECT p.*, last_n FROM participants p
              JOIN (SELECT conv_id, n // 512 AS part, max(n) AS last_n FROM ranked GROUP BY ALL) e
                  ON e.conv_id IS NOT DISTINCT FROM p.conv_id AND e.part = p.part)),
    turns AS (
        SELECT m.*, part, participant, role = participant AND m.n >= 512 * part AS is_trained,
               text || '<|im_end|>' AS body,
               '<|im_start|>' || CASE role WHEN participant THEN 'assistant' WHEN 'system' THEN 'system'
                   ELSE 'user name=' || regexp_replace(coalesce(role, 'unknown'), '\s', '_', 'g') END || chr(10) AS head
        FROM ranked m JOIN shown s ON m.conv_id IS NOT DISTINCT FROM s.conv_id AND m.n = s.n),
    placed AS (
        SELECT *, sum(length(head || body) + 1) OVER (PARTITION BY conv_id, part, participant ORDER BY n) - 1 AS ends
        FROM turns)
    SELECT conv_id, part, participant, count(*)::INT AS message_count,
           string_agg(head || body || chr(10), '' ORDER BY ends) AS text,
           list({'start': (ends - length(body))::INT, 'end': ends::INT} ORDER BY ends)
               FILTER (is_trained) AS loss_spans,
           (sum(length(body)) FILTER (is_trained))::BIGINT AS trained_chars
    FROM placed GROUP BY conv_id, part, participant"""

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
               max(page_id) OVER (PARTITION BY html) AS original
        FROM pages),
    judged AS (SELECT *, payload_bytes >= 1000 AND page_id IS DISTINCT FROM original AS is_revisit FROM payloads)
    SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
           CASE WHEN is_revisit THEN original END AS refers_to
    FROM judged"""

URL_VERDICTS = """
    WITH rules(rule_host, rule_path, verdict) AS (
        VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
               ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
    urls AS (
        SELECT row_number() OVER () AS row_no, page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
    FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule_host || rule_path) DESC) = 1"""
