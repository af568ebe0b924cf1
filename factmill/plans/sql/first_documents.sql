-- uses: assemble_documents, first_filing
SELECT * FROM assemble_documents JOIN first_filing USING (doc_id, entity, doc_year)
