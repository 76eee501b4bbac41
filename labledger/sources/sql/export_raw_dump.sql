SELECT if(
    list_contains(tokens, COLUMNS(* EXCLUDE (tokens))::VARCHAR), NULL, COLUMNS(* EXCLUDE (tokens))
)
FROM (SELECT *, $missing_value_tokens AS tokens FROM order_dump)
