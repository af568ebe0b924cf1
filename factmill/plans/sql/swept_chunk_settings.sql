SELECT * FROM (VALUES (500, 50), (1000, 100), (2000, 0), (2000, 200), (4000, 400))
    AS settings (chunk_size, overlap)
