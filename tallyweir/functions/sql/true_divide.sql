SELECT line_id, gas_used, gas_limit, gas_used / nullif(gas_limit, 0) AS gas_used_share
FROM blocks WHERE gas_used IS NOT NULL AND gas_limit IS NOT NULL
