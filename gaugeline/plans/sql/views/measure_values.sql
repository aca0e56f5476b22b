-- uses: named_samples
SELECT hostname, minute_start, measure, value::DOUBLE AS value
FROM named_samples
UNPIVOT (value FOR measure IN (COLUMNS('^(cpu|mem|dsk|paging|net|system)_')))
