-- Money named *_12 is twelve times its value, so that an annual plan's month stays exact.
SELECT *, amount * if(plan_type = 'Annual', 1, 12) AS monthly_12 FROM clean_subscriptions
