-- uses: catalogued_lines
SELECT * FROM catalogued_lines WHERE qty > 0 AND amount > 0 AND province IS NOT NULL
