FROM typed_transactions WHERE origin = 'delivery'
