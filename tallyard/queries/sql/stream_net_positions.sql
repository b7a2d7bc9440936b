-- uses: net_positions
SELECT * FROM net_positions
