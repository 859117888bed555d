-- The stored bulletins, typed and measured.
-- uses: facts_by_route
SELECT * FROM facts_by_route WHERE route = 'store'
