-- uses: riskiest_ports
SELECT * FROM riskiest_ports
