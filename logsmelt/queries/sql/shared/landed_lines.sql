-- The lines of the landing files as a reader sees them: LF, CR and CRLF each end a line.
SELECT source_file, modified_at, unnest(regexp_split_to_array(line_text || chr(10), '\r\n|\r|\n')[:-2]) AS raw_payload
FROM landing_lines
