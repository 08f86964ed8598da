-- The seven tables of the warehouse.
SELECT unnest(['dim_unit', 'dim_uncertainty', 'dim_parameter', 'dim_method', 'dim_location', 'dim_datetime', 'fact'])
    AS table_name
