-- uses: current_states
SELECT * FROM current_states
