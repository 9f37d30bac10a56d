WITH checked AS (
    SELECT unique_key,
           list_filter([
               CASE WHEN open_data_channel_type IS NULL OR open_data_channel_type NOT IN ('PHONE','ONLINE','MOBILE','UNKNOWN','OTHER') THEN 'bad_channel' END,
               CASE WHEN closed_date < created_date THEN 'closed_before_created' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM service_requests
)
SELECT unique_key, reasons FROM checked WHERE len(reasons) > 0
