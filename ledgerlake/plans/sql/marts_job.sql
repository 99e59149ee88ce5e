-- The stored report of the marts job is the January trial balance.
{trial_balance}
