-- uses: synced_contracts
-- The contracts after the whole feed. Statements listed after this one read it in place of the source table.
FROM synced_contracts
