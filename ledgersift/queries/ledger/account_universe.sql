SELECT acct FROM accounts
