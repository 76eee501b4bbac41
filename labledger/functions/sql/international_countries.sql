-- Countries billed as international, in every spelling that order entry has produced.
SELECT unnest([
    'Egypt', 'EGYPT', 'EGPYT', 'Jordan', 'Malaysia', 'Malyasia', 'Nepal',
    'Turkey', 'Türkiye', 'TÃ¼rkiye', 'UAE', 'Uzbekistan'
]) AS spelling
