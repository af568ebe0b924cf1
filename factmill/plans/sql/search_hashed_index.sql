-- uses: search_texts as queries, passage_buckets as passage_terms, query_buckets as query_terms
-- uses: search_hits
SELECT * FROM search_hits
