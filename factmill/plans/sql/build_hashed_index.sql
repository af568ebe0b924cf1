-- uses: search_texts as queries, passage_buckets as passage_terms, build_search_index
SELECT doc_id, chunk_id, term AS bucket, tf, weight, norm FROM build_search_index
