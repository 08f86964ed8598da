-- uses: yearly_locations
FROM yearly_locations AS member
WHERE NOT EXISTS (
    FROM yearly_locations AS earlier
    WHERE earlier.load_year < member.load_year AND earlier.state_code = member.state_code
      AND earlier.county_code = member.county_code AND earlier.site_num = member.site_num
)
