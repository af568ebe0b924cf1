SELECT 2000 AS chunk_size, 200 AS overlap
