-- uses: yearly_methods
FROM yearly_methods AS member
WHERE NOT EXISTS (
    FROM yearly_methods AS earlier
    WHERE earlier.load_year < member.load_year AND earlier.method_type = member.method_type
      AND earlier.method_code = member.method_code AND earlier.method_name = member.method_name
)
