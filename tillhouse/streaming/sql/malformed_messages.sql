-- uses: well_formed_messages
SELECT seq, payload FROM sale_messages ANTI JOIN well_formed_messages USING (seq)
