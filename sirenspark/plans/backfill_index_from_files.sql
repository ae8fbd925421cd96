-- Index documents of every replayed file line, the last line of each sentence id deciding.
-- Posts, features and per-city Naive Bayes models written out in SQL.
WITH lines AS (
  SELECT file_name, line_no, line FROM labelled_lines WHERE file_name LIKE '%.csv'
), decoded AS (
  -- UTF-8; a line that is not valid UTF-8 gets U+FFFD for each byte above 0x7F
  SELECT l.file_name, l.line_no, c.city,
         coalesce(try(decode(l.line)), array_to_string(list_transform(range(0, octet_length(line)), lambda i: CASE WHEN ('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER < 128 THEN chr(('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER) ELSE chr(65533) END), '')) AS text
  FROM lines l LEFT JOIN city_topics c ON c.topic = split_part(l.file_name, '.', 1)
), records AS (
  SELECT file_name, line_no, city,
         CASE WHEN strpos(text, ';') > 0 THEN string_split(text, ';')[-1] END AS label,
         CASE WHEN strpos(text, ';') > 0 THEN string_split(text, ';')[2] END AS sentence,
         CASE WHEN strpos(text, ';') = 0 THEN 'no_separator' WHEN city IS NULL THEN 'unknown_topic' END AS reason
  FROM decoded
), posts AS (
  SELECT file_name, line_no, city, label, sentence,
         CASE WHEN CAST(('0x' || substr(md5('42:' || file_name || ':' || CAST(line_no AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 70
              THEN 'train' ELSE 'test' END AS split
  FROM records WHERE reason IS NULL
), tokens AS (
  SELECT *, regexp_extract_all(lower(regexp_replace(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(sentence, '[\x{1F600}-\x{1F64F}\x{1F300}-\x{1F5FF}\x{1F680}-\x{1F6FF}\x{1F1E0}-\x{1F1FF}]+', '', 'g'), 'https://[\pL\pN_./]+', '', 'g'), 'RT @[\pL\pN_]+: ', '', 'g'), '@[\pL\pN_]+ ', '', 'g'), chr(10), ' '), '^[\t-\r\x{1C}-\x{1F}\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t-\r\x{1C}-\x{1F}\x{85}\p{Zs}\x{2028}\x{2029}]+\z', '', 'g')), '[a-z0-9_]+') AS tokens FROM posts
), terms AS (
  -- Spark ML's default English stop words (181 entries, in its order)
  SELECT *, list_filter(tokens, lambda t: NOT list_contains(['i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would'], t)) AS terms FROM tokens
), term_rows AS (
  SELECT file_name, line_no, city, split, label, unnest(terms) AS term FROM terms
), hashed AS (
  SELECT *, CAST(((xor(((xor(((xor(xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term)), (xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term))) >> 16)) * 2246822507) % 4294967296, (((xor(xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term)), (xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term))) >> 16)) * 2246822507) % 4294967296) >> 13)) * 3266489909) % 4294967296, (((xor(((xor(xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term)), (xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term))) >> 16)) * 2246822507) % 4294967296, (((xor(xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term)), (xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term))) >> 16)) * 2246822507) % 4294967296) >> 13)) * 3266489909) % 4294967296) >> 16)) - CASE WHEN (xor(((xor(((xor(xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term)), (xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term))) >> 16)) * 2246822507) % 4294967296, (((xor(xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term)), (xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term))) >> 16)) * 2246822507) % 4294967296) >> 13)) * 3266489909) % 4294967296, (((xor(((xor(xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term)), (xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term))) >> 16)) * 2246822507) % 4294967296, (((xor(xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term)), (xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term))) >> 16)) * 2246822507) % 4294967296) >> 13)) * 3266489909) % 4294967296) >> 16)) >= 2147483648 THEN 4294967296 ELSE 0 END) AS BIGINT) AS h
  FROM term_rows
), tf AS (
  SELECT file_name, line_no, city, split, label, CAST(((h % 10000) + 10000) % 10000 AS INTEGER) AS bucket, count(*) AS tf
  FROM hashed GROUP BY ALL
), n_train AS (
  SELECT city, count(*) AS n FROM posts WHERE split = 'train' GROUP BY city
), idf AS (
  SELECT d.city, d.bucket, d.doc_freq, ln((n.n + 1.0) / (d.doc_freq + 1.0)) AS idf
  FROM (SELECT city, bucket, count(*) AS doc_freq FROM tf WHERE split = 'train' GROUP BY ALL) d
  JOIN n_train n ON n.city = d.city
  WHERE d.doc_freq >= 5
), x AS (
  SELECT tf.*, tf.tf * idf.idf AS x FROM tf JOIN idf ON idf.city = tf.city AND idf.bucket = tf.bucket
), weights AS (
  SELECT city, label, bucket, sum(x) AS weight FROM x WHERE split = 'train' GROUP BY ALL HAVING sum(x) > 0
), counts AS (
  SELECT city, label, count(*) AS n_docs FROM posts WHERE split = 'train' GROUP BY ALL
), classes AS (
  SELECT c.city, c.label,
         CAST(row_number() OVER (PARTITION BY c.city ORDER BY c.n_docs DESC, c.label) - 1 AS INTEGER) AS class_index,
         c.n_docs,
         ln((c.n_docs + 1.0) / (n.n + count(*) OVER (PARTITION BY c.city))) AS log_prior,
         ln(coalesce(w.ws, 0) + 10000) AS log_norm
  FROM counts c JOIN n_train n ON n.city = c.city
  LEFT JOIN (SELECT city, label, sum(weight) AS ws FROM weights GROUP BY ALL) w ON w.city = c.city AND w.label = c.label
), contrib AS (
  SELECT x.file_name, x.line_no, cl.class_index,
         sum(x.x * (ln(coalesce(w.weight, 0) + 1) - cl.log_norm)) AS s
  FROM x JOIN classes cl ON cl.city = x.city
  LEFT JOIN weights w ON w.city = x.city AND w.bucket = x.bucket AND w.label = cl.label
  WHERE x.x > 0
  GROUP BY ALL
), post_class AS (
  SELECT p.file_name, p.line_no, p.city, p.split, p.label, cl.class_index, cl.label AS predicted,
         cl.log_prior + coalesce(c.s, 0) AS score
  FROM posts p JOIN classes cl ON cl.city = p.city
  LEFT JOIN contrib c ON c.file_name = p.file_name AND c.line_no = p.line_no AND c.class_index = cl.class_index
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY file_name, line_no ORDER BY score DESC, class_index) AS rn,
         lead(score) OVER (PARTITION BY file_name, line_no ORDER BY score DESC, class_index) AS second,
         max(score) OVER (PARTITION BY file_name, line_no) AS mx
  FROM post_class
), z AS (
  SELECT file_name, line_no, sum(exp(score - mx)) AS z FROM ranked GROUP BY ALL
), scored AS (
  SELECT r.file_name, r.line_no, r.city, r.split, r.label, r.predicted, r.class_index AS prediction,
         r.score, 1.0 / z.z AS probability, r.score - r.second AS margin
  FROM ranked r JOIN z ON z.file_name = r.file_name AND z.line_no = r.line_no
  WHERE r.rn = 1
), replay_rows AS (
  SELECT l.file_name, l.line_no, c.city, array_to_string(list_transform(range(0, octet_length(line)), lambda i: CASE WHEN ('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER < 128 THEN chr(('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER) ELSE chr(('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER) END), '') AS txt
  FROM labelled_lines l JOIN city_topics c ON c.topic = split_part(l.file_name, '.', 1)
  WHERE l.file_name LIKE '%.csv'
), raccepted AS (
  SELECT file_name, line_no, city, string_split(txt, ';')[2] AS sentence, sha256(string_split(txt, ';')[2]) AS doc_id
  FROM replay_rows WHERE txt <> '' AND strpos(txt, ';') > 0 AND city IN (SELECT city FROM classes)
), rlast AS (
  SELECT DISTINCT ON (doc_id) * FROM raccepted ORDER BY doc_id, file_name DESC, line_no DESC
), r_terms AS (
  SELECT file_name, line_no, city, list_filter(regexp_extract_all(lower(regexp_replace(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(sentence, '[\x{1F600}-\x{1F64F}\x{1F300}-\x{1F5FF}\x{1F680}-\x{1F6FF}\x{1F1E0}-\x{1F1FF}]+', '', 'g'), 'https://[\pL\pN_./]+', '', 'g'), 'RT @[\pL\pN_]+: ', '', 'g'), '@[\pL\pN_]+ ', '', 'g'), chr(10), ' '), '^[\t-\r\x{1C}-\x{1F}\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t-\r\x{1C}-\x{1F}\x{85}\p{Zs}\x{2028}\x{2029}]+\z', '', 'g')), '[a-z0-9_]+'),
         lambda t: NOT list_contains(['i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would'], t)) AS terms
  FROM rlast
), r_term_rows AS (
  SELECT file_name, line_no, city, unnest(terms) AS term FROM r_terms
), r_hashed AS (
  SELECT *, CAST(((xor(((xor(((xor(xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term)), (xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term))) >> 16)) * 2246822507) % 4294967296, (((xor(xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term)), (xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term))) >> 16)) * 2246822507) % 4294967296) >> 13)) * 3266489909) % 4294967296, (((xor(((xor(xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term)), (xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term))) >> 16)) * 2246822507) % 4294967296, (((xor(xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term)), (xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term))) >> 16)) * 2246822507) % 4294967296) >> 13)) * 3266489909) % 4294967296) >> 16)) - CASE WHEN (xor(((xor(((xor(xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term)), (xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term))) >> 16)) * 2246822507) % 4294967296, (((xor(xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term)), (xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term))) >> 16)) * 2246822507) % 4294967296) >> 13)) * 3266489909) % 4294967296, (((xor(((xor(xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term)), (xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term))) >> 16)) * 2246822507) % 4294967296, (((xor(xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term)), (xor(list_reduce(list_concat(list_transform(range(0, length(term) // 4), lambda i: CAST(ascii(substr(term, 4 * i + 1, 1)) AS HUGEINT) + ascii(substr(term, 4 * i + 2, 1)) * 256 + ascii(substr(term, 4 * i + 3, 1)) * 65536 + CAST(ascii(substr(term, 4 * i + 4, 1)) AS HUGEINT) * 16777216), list_transform(range(4 * (length(term) // 4), length(term)), lambda j: CAST(ascii(substr(term, j + 1, 1)) AS HUGEINT))), lambda h, w: ((((((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) << 13) | ((xor(h, ((((((((w) * 3432918353) % 4294967296) << 15) | ((((w) * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296))) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296), CAST(42 AS HUGEINT)), length(term))) >> 16)) * 2246822507) % 4294967296) >> 13)) * 3266489909) % 4294967296) >> 16)) >= 2147483648 THEN 4294967296 ELSE 0 END) AS BIGINT) AS h
  FROM r_term_rows
), r_x AS (
  SELECT t.*, t.tf * idf.idf AS x
  FROM (SELECT file_name, line_no, city, CAST(((h % 10000) + 10000) % 10000 AS INTEGER) AS bucket, count(*) AS tf
        FROM r_hashed GROUP BY ALL) t
  JOIN idf ON idf.city = t.city AND idf.bucket = t.bucket
), r_contrib AS (
  SELECT x.file_name, x.line_no, cl.class_index,
         sum(x.x * (ln(coalesce(w.weight, 0) + 1) - cl.log_norm)) AS s
  FROM r_x x JOIN classes cl ON cl.city = x.city
  LEFT JOIN weights w ON w.city = x.city AND w.bucket = x.bucket AND w.label = cl.label
  WHERE x.x > 0
  GROUP BY ALL
), r_post_class AS (
  SELECT s.file_name, s.line_no, s.city, cl.class_index, cl.label AS predicted, cl.log_prior + coalesce(c.s, 0) AS score
  FROM rlast s JOIN classes cl ON cl.city = s.city
  LEFT JOIN r_contrib c ON c.file_name = s.file_name AND c.line_no = s.line_no AND c.class_index = cl.class_index
), r_ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY file_name, line_no ORDER BY score DESC, class_index) AS rn,
         max(score) OVER (PARTITION BY file_name, line_no) AS mx
  FROM r_post_class
), r_z AS (
  SELECT file_name, line_no, sum(exp(score - mx)) AS z FROM r_ranked GROUP BY ALL
), r_scored AS (
  SELECT r.*, 1.0 / z.z AS probability
  FROM r_ranked r JOIN r_z z ON z.file_name = r.file_name AND z.line_no = r.line_no
  WHERE r.rn = 1
)
SELECT l.doc_id, s.city AS location, s.predicted AS content
FROM rlast l JOIN r_scored s ON s.file_name = l.file_name AND s.line_no = l.line_no
