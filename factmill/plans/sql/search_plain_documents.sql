-- uses: plain_passages as passages, benchmark_texts as queries, search_hits
SELECT search_id AS item_id, rank, doc_id, chunk_id, score FROM search_hits
