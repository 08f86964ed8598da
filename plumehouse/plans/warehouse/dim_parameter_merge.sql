-- uses: yearly_parameters
FROM yearly_parameters AS member
WHERE NOT EXISTS (
    FROM yearly_parameters AS earlier
    WHERE earlier.load_year < member.load_year AND earlier.parameter_code = member.parameter_code
)
