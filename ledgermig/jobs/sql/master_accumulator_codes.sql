-- Accumulator mappings typed exactly Master, or untyped.
SELECT legacy_id, brm_id, type FROM code_map WHERE feed = 'accumulator' AND (type IS NULL OR type = 'Master')
