-- uses: assemble_documents as texts, text_pieces
SELECT * FROM text_pieces
