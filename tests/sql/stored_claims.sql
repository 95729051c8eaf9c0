-- The keys and unique values that are taken before a load, spelled as in staged_row_claims.
SELECT table_name || 'key' || key_value AS claim FROM ${stored_key_values}
UNION
SELECT table_name || 'unique' || content FROM ${stored_unique_values}
