SELECT * FROM {compare_policies}
