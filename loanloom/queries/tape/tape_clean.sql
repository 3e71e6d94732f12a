-- uses: tape_parsed tape_rejects
SELECT * FROM tape_parsed ANTI JOIN tape_rejects USING (record_no)
