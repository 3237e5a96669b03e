SELECT x.fix_id, x.trans_num, f.is_fraud AS old_is_fraud, x.is_fraud AS new_is_fraud
FROM label_fixes x JOIN f ON f.trans_num = x.trans_num
