-- uses: stream_new_locations
SELECT city, state, country, lookup_text, n_lines FROM stream_new_locations
