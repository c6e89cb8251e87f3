-- uses: snapshot_manifest
SELECT *
FROM snapshot_manifest
WHERE is_valid AND folder = 'outputs_csv' AND label = 'Combined Output' AND ext = 'csv'
