FROM (FROM contracts UNION ALL BY NAME FROM contract_changes)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY synced_at DESC, change_id DESC NULLS LAST) = 1
