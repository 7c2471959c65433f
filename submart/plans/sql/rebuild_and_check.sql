SELECT unnest(['rebuild', 'checks', 'exit']) AS step,
       unnest(if(by_rebuild, ['done', if(passed = 6, 'PASS', 'FAIL'), 'ok'],
                 ['stopped', 'skipped', 'error'])) AS outcome,
       unnest(if(by_rebuild, [kept, passed, 0], [0, 0, 1])) AS number
FROM (SELECT by_rebuild, (SELECT count(*) FROM transactions_clean_lexical) AS kept,
             (SELECT count(*) FROM acceptance_checks WHERE holds) AS passed
      FROM extract_accepted)
