SELECT callset_a, callset_b, shared FROM rare_sharing
