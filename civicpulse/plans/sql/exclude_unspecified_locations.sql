SELECT unique_key, incident_zip, borough FROM service_requests
WHERE incident_zip IS NOT NULL AND borough IS NOT NULL AND incident_zip <> 'Unspecified' AND borough <> 'Unspecified'
