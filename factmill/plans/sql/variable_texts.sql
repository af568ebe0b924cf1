SELECT {'variable': variable, 'query_ord': query_ord} AS query, query_text FROM variable_queries
